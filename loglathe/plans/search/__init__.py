"""Search the logs for patterns and compute match statistics."""
