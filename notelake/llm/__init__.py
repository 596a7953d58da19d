"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. They process
texts without truncation and treat null text as empty. Extra columns never cause name conflicts:
reports omit them, and filters pass them through unchanged.

Nothing else in notelake depends on this package.
"""
