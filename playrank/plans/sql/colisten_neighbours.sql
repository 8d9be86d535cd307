SELECT item_id, pos, neighbour_id, shared_listeners, cosine FROM neighbours
