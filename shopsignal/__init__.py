"""Event-time analytics for a web shop's behaviour, web-log, login and order feeds."""

__version__ = "0.1.0"
