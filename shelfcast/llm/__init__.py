"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and encoding.

Nothing else in the library depends on this package. All of its operators follow these conventions:

* Null text is treated as empty, and text is never truncated. Each task holds one Arrow batch at a time and
  processes long texts in windows or chunks, which does not affect the results.
* IDs may be duplicated or null. Every input row gets its own result, and null IDs
  sort last.
* Unused input columns never interfere with an operator. When they are passed through, any column with the same
  name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
* Some operators scan their input twice, so the input must be deterministic.
"""
