"""The classifier, versioned model store, run log and prediction explanations."""
