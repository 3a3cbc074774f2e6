SELECT id, name, email, quota FROM latest_requests
