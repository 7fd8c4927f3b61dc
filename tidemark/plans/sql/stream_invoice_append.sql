SELECT * FROM invoice
