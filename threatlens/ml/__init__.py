"""Attack-type and outcome classifiers: encoding, training, tuning and evaluation."""
