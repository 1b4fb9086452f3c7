"""Models trained on page view traffic."""
