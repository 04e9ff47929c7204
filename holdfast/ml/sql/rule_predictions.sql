SELECT * FROM behaviour_probabilities WHERE as_of_date IS NULL
