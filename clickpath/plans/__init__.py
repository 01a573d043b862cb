"""End-to-end plans: request decoding, result sinks, jobs and standing reports."""
