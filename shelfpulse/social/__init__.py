"""Analytics on social media posts about product lines and their relationship to sales."""
