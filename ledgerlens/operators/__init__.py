"""DataFrame-to-DataFrame operators: statements, prices, reports, scores, peers, training, ML."""
