"""Brute-force reference implementations of the queries. They loop over all rows and share no code with the library.

Each model is named after its query, takes ``support.Tables`` and returns the expected rows.
"""
