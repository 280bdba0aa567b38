SELECT * EXCLUDE (branch_id, called_at, received_at, y), (y = 'yes')::INT AS target FROM @valid_contacts
