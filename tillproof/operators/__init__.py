"""Feed-agnostic DataFrame operators.

Each is designed for skewed keys: it aggregates before shuffling, and runs window functions or
Python code only over groups whose size is bounded regardless of data volume.
"""
