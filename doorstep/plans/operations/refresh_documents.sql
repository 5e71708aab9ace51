-- To be evaluated after the change feed.
SELECT * FROM order_documents
