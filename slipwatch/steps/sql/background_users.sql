SELECT user_id FROM user_accounts WHERE record_type = 6
