"""Prepare text corpora for language model training.

* Cleaning: ``html_text``, ``line_dedup``, ``near_duplicates``, ``decontamination``.
* Scoring and classification: ``toxicity``, ``quality``, ``licenses``.
* Formatting and search: ``chat``, ``tokens``, ``packing``, ``neighbours``.

Document operators require the columns ``doc_id`` and ``text``. Added columns overwrite any with the
same name, and other columns pass through. Nothing else in the library depends on this package.
"""
