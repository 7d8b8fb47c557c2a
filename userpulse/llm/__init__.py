"""Operations for preparing language-model training text at corpus scale.

Each module holds one operation on a table of documents (or web pages); ``jobs`` applies
them to the tables of a data folder.
"""
