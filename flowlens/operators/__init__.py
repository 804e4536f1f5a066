"""DataFrame-to-DataFrame operators: store, accuracy, traffic and the model."""
