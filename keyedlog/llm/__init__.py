"""Operators that prepare text for language-model training.

Each module holds one operator and its DataFrame interface; ``queries`` holds
the jobs that apply them to whole tables.
"""
