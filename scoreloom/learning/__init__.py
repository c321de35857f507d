"""Models fitted to the evaluation data: ratings, difficulties and predictions."""
