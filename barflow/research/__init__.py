"""Decision events, features, labels, event studies and trade log validation.

To avoid look-ahead bias, features use only bars that had closed by the decision time. Anything
that uses future data is a label or a diagnostic, and is kept in separate functions and tables.
"""
