"""Operations for preparing large text corpora: quality rules, de-duplication, tokenizing, scoring and archives.

Each module holds one operation with its own general interface, and a job taking ``(spark, folder)`` that applies it
to the whole table it is meant for. Nothing else in the library imports this package.
"""
