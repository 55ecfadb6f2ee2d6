"""DataFrame operators that keep tasks balanced when keys are skewed."""
