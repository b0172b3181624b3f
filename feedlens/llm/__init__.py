"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators share a few conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- Other input columns never affect the result, regardless of their names. Columns added by an
  operator replace input columns of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.
"""

from feedlens.session import register_module_by_value

register_module_by_value(__name__)
