"""Jobs that connect operators to storage.

Each job takes its input and storage locations as arguments, logs its results, and propagates all exceptions.
"""
