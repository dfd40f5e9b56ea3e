"""Reusable DataFrame transformations.

``frames``, ``joins``, ``as_of``, ``ordering``, ``windows``, ``neighbourhood``, ``ranking`` and ``graph`` are
general-purpose and designed to handle heavily skewed keys. The other modules build service-specific
analyses on top of them.
"""
