"""Live reports over the delivery feed read as a stream."""
