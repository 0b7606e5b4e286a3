"""The four standard reports, and the jobs that write, configure and resume them."""
