"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` and a `text` column (chat formatting takes
conversation turns). Other columns are ignored regardless of name, and filters pass them through
unchanged. Null text is treated as empty, long texts are never truncated, and empty input produces
empty output.
"""

from rotorwatch.session import register_module_by_value

register_module_by_value(__name__)
