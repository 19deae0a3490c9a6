"""DataFrame operators: tokens, features, vocabulary, statistics, search, pairs."""
