"""Read-only reports. Each accepts a directory path or an open `Tables` instance as `data`.

Unless stated otherwise, a project's total includes all its pledges, regardless of date or
refund status, and string comparisons are exact.
"""
