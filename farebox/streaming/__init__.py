"""Trip message streams: publishing, parsing and event-time windows."""
