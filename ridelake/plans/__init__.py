"""The load jobs: archives to landing zone, landing zone to trip table, trip table to reports."""
