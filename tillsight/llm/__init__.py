"""Operations that turn raw documents into training data for language models.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``source`` ...) and the job that applies it to a folder of tables.
"""
