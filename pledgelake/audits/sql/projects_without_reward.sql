SELECT id, name, email, deadline FROM projects ANTI JOIN rewards USING (id)
