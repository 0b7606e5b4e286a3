"""Diagnostic jobs for traces, message templates, loggers, hosts, requests and incidents."""
