"""Operations that turn a corpus of documents into training data.

Each module holds one operation on a DataFrame of documents and a ``*_job``
function that runs it over a folder of tables. Nothing else in the library
imports this subpackage.
"""
