"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Other columns are never read, regardless
of their names, and filters pass them through unchanged. Null text is treated as empty, invalid UTF-8 is treated as
U+FFFD, and text is never truncated. Empty input produces empty output. Each operator documents how it handles null
or duplicate ids.
"""

from afterbell.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
