SELECT * FROM typed_header
