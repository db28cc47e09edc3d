"""Spark analytics for a programming-practice platform.

Recommends questions (tag affinity, implicit-feedback ALS and their blend),
grades recorded program outputs against test cases and limits in batch or as a
stream, builds rankings, searches and comment threads, and validates and
applies bulk changes to the platform tables. Everything is a DataFrame plan.
"""
