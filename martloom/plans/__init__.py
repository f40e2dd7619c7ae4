"""The business domains and the jobs that run on them, composed from the operators.

Each package has a ``queries`` module whose functions take a session and the input folder.
"""
