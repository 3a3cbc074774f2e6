"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. These rules hold for every operator:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- IDs may be null or duplicated. Each row is treated as a separate document.
- Extra columns may have any name and are passed through or ignored. Output columns replace those of the same name.
- An empty corpus produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
