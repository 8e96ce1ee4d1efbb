"""Jobs that prepare text for training language models.

Each module holds one operator on DataFrames; :mod:`patchscope.llm.queries`
applies them to a table folder. Nothing else in the package imports this
subpackage.
"""
