"""Where data lives: stores, review parsing, the feature store and the model bundle."""
