-- Number of payment documents.
SELECT COUNT(*) AS n FROM pay_docs
