"""Models trained on earlier projects and pledges and applied to later ones.

Each predictor returns the true label alongside its prediction, so it can be evaluated on the
holdout period directly from its output.
"""
