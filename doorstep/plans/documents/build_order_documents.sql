SELECT * FROM order_documents
