SELECT item_id, rmsid_int FROM item_numbers
