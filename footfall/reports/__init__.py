"""The reports. Each takes a session and a source, and returns a DataFrame.

The source is a location of raw tables, a location of a built star schema, or a ``Star``, for
instance one narrowed by ``drill_through``. Copies of a row count once, and orders count under the
date and traffic source of their session, unless a report says otherwise.
"""
