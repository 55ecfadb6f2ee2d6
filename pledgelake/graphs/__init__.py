"""Graph analytics jobs for accounts, cards, backers and projects."""
