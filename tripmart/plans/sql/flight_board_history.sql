{_board}
