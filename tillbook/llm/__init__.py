"""Text preprocessing for language model training: archiving, extraction, filtering, deduplication and packing.

Operators are DataFrame transformations; `jobs` applies them to the tables in a data folder, and
`stages` wraps them as filters. Nothing else in the library depends on this package.
"""
