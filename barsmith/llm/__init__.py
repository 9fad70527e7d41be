"""Preparing text corpora for language models: filtering, de-duplication, packing and archives.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
:mod:`barsmith.llm.queries` applies them to whole tables of a folder.
"""
