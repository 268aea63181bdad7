"""Text corpus preparation for language model training. See README.md in this directory.

Nothing else in the library imports this subpackage.
"""
