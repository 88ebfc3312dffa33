"""aeroframe: Spark jobs for airline booking events.

Reads nested booking envelopes (landed as tables or arriving as JSON lines)
and an airport list, flattens them to one row per envelope, passenger and
flight, checks and repairs passenger ages, and reports passengers by
destination, route, carrier and time. Every job is a DataFrame plan made of
built-in Spark operators.
"""

__version__ = "0.1.0"
