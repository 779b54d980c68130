"""Spark SQL expression builders.

Each builder takes and returns SQL strings, so the library's DataFrame plans and its exported
checks share one definition and cannot diverge.
"""
