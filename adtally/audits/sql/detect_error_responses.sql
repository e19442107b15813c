SELECT * FROM refused_answers
