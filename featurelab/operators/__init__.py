"""DataFrame operators: text, features, statistics, classification and recommendation."""
