SELECT count(*) AS review_count FROM book_reviews
