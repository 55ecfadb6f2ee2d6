SELECT email, name FROM users ANTI JOIN backers USING (email) ANTI JOIN creators USING (email)
