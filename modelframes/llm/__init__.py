"""Text preprocessing for language-model training: filter, deduplicate, decontaminate, pseudonymize, mix and pack.

Unless an operator documents otherwise, each input row is a document and gets its own result, even if it is a duplicate;
null text is treated as empty; null ids sort last; empty input produces empty output; and output columns overwrite
input columns of the same name. Ids are integers. Texts are always processed whole, so a task needs memory of roughly
20 times the size of its longest text.
"""
