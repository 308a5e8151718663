"""Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive weeks late and duplicates at any time, and nothing may be lost or double-counted.
The streams therefore use no watermarks and never expire seen ids. See ``state`` for how those ids
are stored.
"""
