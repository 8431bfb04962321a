SELECT request_id, pos, echoed, ts FROM listed
