"""Text corpus preprocessing for language model training.

Operators are DataFrame-to-DataFrame transformations. Documents have an integer ``doc_id`` and a
``text``; some operators also read ``lang`` or ``source``. Other columns are ignored or passed
through, regardless of name. Null text is treated as empty, and empty input returns no rows.
"""
