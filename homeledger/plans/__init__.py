"""Jobs that read, transform and write: the consumer, the producer and the listing table."""
