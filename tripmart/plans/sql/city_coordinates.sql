{_coords}
