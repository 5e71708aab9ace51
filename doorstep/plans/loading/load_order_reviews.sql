SELECT * FROM loaded_reviews
