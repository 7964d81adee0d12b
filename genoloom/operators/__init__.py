"""DataFrame operators, from p-value ranking to random forest training and prediction."""
